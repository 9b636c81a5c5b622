"""`python -m wayfare.llm <job> --data-dir ... --save ...`"""

from wayfare.cli import discover_jobs, main
from wayfare.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
