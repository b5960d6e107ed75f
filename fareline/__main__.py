"""``python -m fareline``: see :mod:`fareline.cli`."""

from fareline.cli import main

main()
