"""Cars joined with their reviews (silver), scores per car (gold), and audits of both."""
