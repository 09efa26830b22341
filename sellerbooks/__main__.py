"""Entry point for ``python -m sellerbooks`` and for ``spark-submit``."""

from sellerbooks.cli import main

if __name__ == "__main__":
    main()
