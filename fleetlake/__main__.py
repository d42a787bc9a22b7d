"""``python -m fleetlake``: see ``fleetlake.cli``."""

import sys

from fleetlake.cli import main

sys.exit(main())
