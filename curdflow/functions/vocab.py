"""Fixed value lists used when generating batches."""

# Campaign attribute vocabularies; each attribute is drawn uniformly from its
# list.  None in the ad-content list means the tag carries no content.
UTM_SOURCES = ["Google", "Facebook", "Twitter", "LinkedIn", "Instagram"]
UTM_MEDIUMS = ["CPC", "email", "social", "referral", "banner"]
UTM_CAMPAIGNS = ["Cheese_Festival", "Winter_Discount", "Black_Friday", "Holiday_Special", "Spring_Promo"]
UTM_TERMS = ["cheese", "gourmet", "artisan", "dairy", "delicacy"]
UTM_CONTENTS = ["image1", "image2", "text_link", "button_click", None]

# The product catalogue: fifteen Swiss cheeses, then fifteen others.
SWISS_CHEESES = [
    "Emmental", "Gruyère", "Appenzeller", "Tête de Moine", "Sbrinz",
    "Raclette", "Tilsit", "Vacherin Fribourgeois", "Berner Alpkäse", "L'Etivaz",
    "Schabziger", "Formaggio d'Alpe Ticinese", "Bleuchâtel", "Vacherin Mont d'Or", "Tomme Vaudoise",
]
OTHER_CHEESES = [
    "Cheddar", "Brie", "Camembert", "Gouda", "Parmesan",
    "Mozzarella", "Blue Cheese", "Feta", "Goat Cheese", "Provolone",
    "Manchego", "Roquefort", "Pecorino", "Havarti", "Asiago",
]

# Given and family names for generated shoppers: 48 x 48 = 2,304 full names,
# so no single name holds much more than 0.04% of a large draw.
GIVEN_NAMES = [
    "Anna", "Ben", "Chloé", "David", "Elena", "Felix", "Greta", "Hugo",
    "Ines", "Jonas", "Katrin", "Luca", "Marie", "Noah", "Olivia", "Paul",
    "Rahel", "Simon", "Tamara", "Urs", "Vera", "Walter", "Yara", "Zoé",
    "Amélie", "Bruno", "Carla", "Dominik", "Eva", "Fabian", "Gianna", "Heidi",
    "Ivan", "Julia", "Karim", "Lea", "Matteo", "Nina", "Oscar", "Priya",
    "Quentin", "Rosa", "Sven", "Tanja", "Ueli", "Valentin", "Wen", "Xavier",
]
FAMILY_NAMES = [
    "Müller", "Meier", "Schmid", "Keller", "Weber", "Huber", "Schneider", "Meyer",
    "Steiner", "Fischer", "Gerber", "Brunner", "Baumann", "Frei", "Zimmermann", "Moser",
    "Widmer", "Wyss", "Graf", "Roth", "Bianchi", "Rossi", "Favre", "Rochat",
    "Dubois", "O'Neill", "Nguyen", "Okafor", "García", "Silva", "Kowalski", "Jensen",
    "Lindqvist", "Novak", "Papadopoulos", "Yilmaz", "Tanaka", "Kim", "Dupont", "Bernasconi",
    "Lehmann", "Bühler", "Ammann", "Vogel", "Zürcher", "Lüthi", "Da Silva", "Mac-Lean",
]
