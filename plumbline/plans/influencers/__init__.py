"""Exploratory analysis of influencer posts and video channels."""
