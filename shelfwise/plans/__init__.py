"""Multi-step jobs: validated loads, cascading removal and the tagged report run."""
