"""``python -m bizlens``: see ``bizlens.cli``."""

import sys

from bizlens.cli import main

sys.exit(main())
