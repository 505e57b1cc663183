"""Entry point for ``python -m martwright`` and ``spark-submit martwright/__main__.py``."""

from martwright.cli import main

if __name__ == "__main__":
    main()
