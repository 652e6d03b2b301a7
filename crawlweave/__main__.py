import sys

from crawlweave.cli import main

sys.exit(main())
