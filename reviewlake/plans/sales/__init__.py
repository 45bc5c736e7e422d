"""Sales analytics: chat search attribution and accessory recommendations."""
