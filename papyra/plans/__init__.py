"""Multi-stage jobs: each stage writes its table and a run-log row, on failure too."""
