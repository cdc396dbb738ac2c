"""``python -m tidings`` runs the ingest command line (see ``tidings.cli``)."""

from tidings.cli import main

main()
