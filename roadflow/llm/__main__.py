import sys

from roadflow.llm.cli import main

sys.exit(main())
