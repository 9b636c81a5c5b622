"""Default sections for the standard 39-column headway file, for users without their own sections table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.tables import SCHEMAS
from wayfare.storage import column_names

# Metro line -> (up, down) directions, each mapping a section's first station ID to its section code.
SECTION_STARTS = {
    1: ({100: 101, 126: 111}, {100: 101, 127: 111}),
    2: ({200: 201, 237: 211, 255: 221}, {200: 201, 238: 211, 256: 221}),
    3: ({300: 301, 331: 311}, {300: 302, 332: 312}),
    4: ({400: 401}, {400: 402}),
    5: ({500: 501}, {500: 501}),
    6: ({600: 601, 625: 611, 641: 601}, {600: 602, 626: 612, 642: 602}),
    7: ({700: 701, 726: 711}, {700: 702, 727: 712}),
    8: ({800: 801, 826: 811, 845: 821}, {800: 801, 827: 811, 846: 821}),
    9: ({900: 901, 924: 911}, {900: 902, 925: 912}),
    10: ({1000: 1001, 1045: 1011}, {1000: 1001, 1046: 1011}),
    11: (
        {1100: 1101, 1134: 1111, 1137: 1121, 1155: 1101},
        {1100: 1101, 1135: 1111, 1138: 1121, 1156: 1101},
    ),
    12: ({1200: 1201, 1247: 1211}, {1200: 1201, 1248: 1211}),
    13: ({1300: 1301}, {1300: 1301}),
    16: ({1600: 1601, 1630: 1611}, {1600: 1602, 1631: 1612}),
}


def build_standard_sections(spark: SparkSession) -> DataFrame:
    """Build the `metro_sections` table. Each section ends just before the next one, or at the line's last ID."""
    ranges = [
        (line, direction, id_from, next_start - 1, code)
        for line, directions in SECTION_STARTS.items()
        for direction, starts in enumerate(directions)
        for (id_from, code), next_start in zip(
            starts.items(), [*starts, 100 * (line + 1)][1:]
        )
    ]
    schema = SCHEMAS["metro_sections"]
    return spark.createDataFrame(
        pa.table([range(1, len(ranges) + 1), *zip(*ranges)], column_names(schema)),
        schema,
    )
