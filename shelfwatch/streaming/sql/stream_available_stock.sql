FROM $current_stock
