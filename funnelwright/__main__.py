import sys

from funnelwright.cli import main

sys.exit(main())
