"""Entry point for ``python -m civitome`` and for ``spark-submit``."""

from civitome.cli import main

if __name__ == "__main__":
    main()
