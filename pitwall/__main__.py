import sys

from pitwall.cli import main

main(sys.argv[1:])
