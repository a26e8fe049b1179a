"""Multi-step jobs: table builds, experiments, fitted units and scoring."""
