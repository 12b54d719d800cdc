"""Entry point for ``python -m hourlake`` and ``spark-submit``."""

from hourlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
