"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Operators that add columns replace input
columns of the same name and pass all others through; operators that return a new table read only
the columns they name.
"""

from wayfare.session import register_pickle_by_value

register_pickle_by_value(__name__)
