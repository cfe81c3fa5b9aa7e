"""Fixed business data that no table holds: menu, plans, bank regions and pizza prices.

Each mapping is tiny and fixed, so queries embed it in the plan as a literal
map instead of joining a lookup table.
"""

# Diner menu: product id -> (name, price in whole currency units).
MENU = {1: ("sushi", 10), 2: ("curry", 15), 3: ("ramen", 12)}
MENU_NAMES = {k: v[0] for k, v in MENU.items()}
MENU_PRICES = {k: v[1] for k, v in MENU.items()}

# Subscription plans: plan id -> (name, price); churn has no price.
PLANS = {
    0: ("trial", "0.00"),
    1: ("basic monthly", "9.90"),
    2: ("pro monthly", "19.90"),
    3: ("pro annual", "199.00"),
    4: ("churn", None),
}
PLAN_NAMES = {k: v[0] for k, v in PLANS.items()}
PLAN_PRICES = {k: v[1] for k, v in PLANS.items() if v[1] is not None}

# Bank regions: region id -> name.
REGIONS = {1: "Australia", 2: "America", 3: "Africa", 4: "Asia", 5: "Europe"}

# Pizza prices by exact recipe name; other recipes earn the default.
PIZZA_PRICE_MEATLOVERS = 12
PIZZA_PRICE_OTHER = 10
