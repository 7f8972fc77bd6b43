"""Business reports on the star schema: sales, buyers, sellers, delivery, payments and reviews."""
