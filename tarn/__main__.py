"""Entry point for ``python -m tarn``."""

from tarn.cli import main

if __name__ == "__main__":
    main()
