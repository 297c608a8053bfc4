"""Lookup values of the seeded stand-in events."""

# Towns, each with two stores: (store id, store name).
TOWNS = (
    "Newcastle", "Wollongong", "Ballarat", "Bendigo", "Cairns", "Toowoomba", "Mount Gambier", "Bunbury",
)
STORES = tuple((f"S{n:03d}", f"{town} {part}") for n, (town, part) in enumerate([(t, p) for p in ("Central", "Station") for t in TOWNS][:15], 1))
SKIN_TYPES = ("Oily", "Dry", "Combination", "Sensitive", "Normal")  # by n % 5
PAYMENT_METHODS = ("Credit Card", "Debit Card", "EFTPOS", "Cash")  # by n % 4

DEVICES = ("Mobile", "Desktop", "Tablet", "Mobile")  # by n % 4
REFERRERS = ("Search", "Category", "Recommendation", "Email", "Direct")  # by n % 5

REVIEW_TITLES = ("My new favourite", "Does the job", "Would recommend", "Average", "Did not suit me", "Good but pricey")  # by n % 6
REVIEW_TEXTS = (
    "I have used it for a month and will order it again.",
    "The bottle leaked a little, the product itself is fine.",
    "Smells pleasant and lasts long.",
    "I expected more from the description.",
)  # by n % 4
AGE_RANGES = ("18-24", "25-34", "35-44", "45-54", "55+")  # by n % 5

INTERACTION_TYPES = (
    "email_open", "email_click", "push_notification", "search", "category_browse", "product_click",
)  # by n % 6
SEARCH_QUERIES = ("shampoo for curls", "hay fever tablets", "night cream", "baby wipes", "travel size")  # by n % 5
INTERACTION_CHANNELS = ("Email", "App", "Web")  # by n % 3
