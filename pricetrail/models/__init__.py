"""Machine learning jobs: classification, price prediction and product discovery."""
