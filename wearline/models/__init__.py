"""Training, inference and evaluation for wear and remaining useful life models."""
