-- with: plausible_listings
SELECT listing_id, total_area, rooms, balcony, ceiling_height FROM plausible_listings
