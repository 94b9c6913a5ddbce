"""Run a corpus job: ``python -m idlewatch.llm <job> <source> [options]``."""

from idlewatch import cli
from idlewatch.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_module_jobs(jobs))
