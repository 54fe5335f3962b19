"""Reports on the stored sales and on the runs that loaded them."""
