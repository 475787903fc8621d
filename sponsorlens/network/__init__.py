"""Graph analysis of brands and influencers connected by campaigns."""
