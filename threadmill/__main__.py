import sys

from threadmill.cli import main

sys.exit(main())
