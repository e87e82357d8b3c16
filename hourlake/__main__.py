import sys

from hourlake.cli import main

sys.exit(main())
