"""Run with `python -m callyield`, or pass this file to spark-submit."""

from callyield.cli import main

if __name__ == "__main__":
    main()
