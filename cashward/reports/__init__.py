"""Read-only reports that explain the adjustment and restate the books with it applied."""
