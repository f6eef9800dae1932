"""Models of wallet behaviour, trained and applied with Spark ML."""
