"""Entry point for ``python -m trug``; see :mod:`trug.cli`."""

from trug.cli import main

if __name__ == "__main__":
    main()
