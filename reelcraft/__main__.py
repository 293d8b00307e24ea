import sys

from reelcraft.cli import main

sys.exit(main())
