import sys

from meterflow.cli import main

sys.exit(main())
