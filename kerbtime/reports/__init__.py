"""Dashboard and service planning reports computed from the models."""
