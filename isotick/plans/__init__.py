"""Domain logic as DataFrame transformations, and the queries built solely from them."""
