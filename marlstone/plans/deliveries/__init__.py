"""Jobs for predicting late food deliveries."""
