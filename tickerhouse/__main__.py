import sys

from tickerhouse.cli import main

sys.exit(main())
