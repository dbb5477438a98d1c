"""Reports on shelf checks, carts, missing dates, stock and lots."""
