"""Entry point for running a job: ``python -m backbeat JOB --data DIR``."""

from backbeat.cli import main

if __name__ == "__main__":
    main()
