"""Remaining useful life (RUL) models: training, validation, persistence and scoring."""
