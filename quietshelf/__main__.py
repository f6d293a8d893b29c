import sys

from quietshelf.cli import main

sys.exit(main())
