"""Run a job with ``python -m tarnflow``, or by passing this file to ``spark-submit``."""

from tarnflow.cli import main

if __name__ == "__main__":
    main()
