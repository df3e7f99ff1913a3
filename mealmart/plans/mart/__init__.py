"""Build the star schema and keep its dimensions up to date."""
