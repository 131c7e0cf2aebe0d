"""Run a corpus job from the command line: ``python -m finishline.llm JOB DATA``."""

import sys

from finishline.cli import main
from finishline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs], program="finishline.llm"))
