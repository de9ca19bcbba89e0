import sys

from isotick.cli import main

sys.exit(main())
