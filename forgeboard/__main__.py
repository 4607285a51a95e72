import sys

from forgeboard.cli import main

sys.exit(main())
