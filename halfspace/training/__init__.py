"""Iterative training of linear models on partitioned instances."""
