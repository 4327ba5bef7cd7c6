import sys

from calima.cli import main

sys.exit(main())
