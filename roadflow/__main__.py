import sys

from roadflow.cli import main

sys.exit(main())
