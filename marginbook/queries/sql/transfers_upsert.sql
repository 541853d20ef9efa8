SELECT * EXCLUDE (listing_count) FROM current_listings
