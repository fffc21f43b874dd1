"""The soft-voting ensemble: training, validation, storage and scoring."""
