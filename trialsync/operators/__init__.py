"""Skew-resistant DataFrame operators: no single hot key determines a task's workload."""
