"""Run a corpus job from the command line: `python -m txnrisk.llm JOB DATA_DIR`."""

from txnrisk.cli import main
from txnrisk.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
