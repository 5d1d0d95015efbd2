"""``python -m spindle <job> ...`` runs the command-line entry."""

from spindle.cli import main

main()
