"""Statistical models that explain and predict delay."""
