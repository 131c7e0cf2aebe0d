"""Entry point for ``python -m finishline`` and ``spark-submit``."""

from finishline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
