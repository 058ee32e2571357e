"""CLI entry point for ``python -m tiffin`` and ``spark-submit``."""

from tiffin.cli import run_program

if __name__ == "__main__":
    run_program()
