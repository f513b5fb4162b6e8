"""Entry point for `python -m spellclock` and for `spark-submit`."""

from spellclock.cli import main

if __name__ == "__main__":
    main()
