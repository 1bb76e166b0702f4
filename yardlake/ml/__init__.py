"""Models of plays and routes, trained and applied with MLlib."""
