"""Entry point for ``python -m pricelens``."""

from pricelens.cli import main

if __name__ == "__main__":
    main()
