"""Column expressions shared by the jobs: text cleaning, money and dates."""
