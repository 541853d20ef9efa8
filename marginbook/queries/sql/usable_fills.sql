SELECT * FROM signed_fills WHERE is_usable
