"""Data dictionary: raw table descriptions and the column descriptions shared by all models."""

RAW_DESCRIPTIONS = {
    "raw_orders": "Exported orders, each with its status and the times of its steps as text.",
    "raw_order_items": "Exported order lines: one unit of a product, its seller and its amounts.",
    "raw_order_payments": "Exported payments, of which an order may have several.",
    "raw_order_reviews": "Exported reviews, with every version of each.",
    "raw_customers": "Exported customer records, each with its buyer and delivery address.",
    "raw_products": "Exported products, with their category, listing and measures.",
    "raw_sellers": "Exported sellers, with the address that they ship from.",
    "raw_geolocation": "Exported coordinates that were observed in each zip prefix.",
    "raw_category_translation": "Exported English names of the product categories.",
}

COLUMN_DESCRIPTIONS = {
    # Orders
    "order_id": "Identifies an order.",
    "order_status": "The step that the order has reached, as exported.",
    "purchased_at": "When the order was placed.",
    "approved_at": "When the order's payment was approved.",
    "delivered_to_carrier_at": "When the order was handed to the carrier.",
    "delivered_to_customer_at": "When the order reached the customer.",
    "estimated_delivery_at": "The delivery day promised at purchase.",
    "purchased_date": "Day of the purchase.",
    "delivered_date": "Day of the delivery, null until then.",
    "estimated_delivery_date": "Promised delivery day.",
    "line_count": "Number of lines in the order.",
    "seller_count": "Number of different sellers in the order.",
    "items_total": "Prices and freight of all lines of the order.",
    # Order lines
    "sales_key": "Order and line number joined by a hyphen.",
    "order_item_id": "Number of the line within its order.",
    "shipping_limit_date": "The seller's deadline for handing the line to the carrier.",
    "price": "Price of the unit, with two decimals once staged.",
    "freight_value": "Freight charged for the unit, with two decimals once staged.",
    "total_amount": "Price plus freight; null if either is unknown.",
    # Payments
    "payment_key": "Order and payment number joined by a hyphen.",
    "payment_sequential": "Number of the payment within its order.",
    "payment_type": "Means of payment.",
    "payment_installments": "Number of installments agreed.",
    "payment_value": "Amount paid.",
    "payment_count": "Number of payments towards the order.",
    "paid_total": "All payments towards the order.",
    # Reviews
    "review_id": "Identifies a review across its versions.",
    "review_score": "The buyer's rating, from 1 (worst) to 5 (best).",
    "comment_title": "Heading of the review, if it has one.",
    "comment_message": "Free text of the review, if it has any.",
    "created_at": "When the buyer was asked for the review.",
    "answered_at": "When the buyer gave the review.",
    "review_count": "Number of scored reviews of the order.",
    "mean_review_score": "Mean score of the order's reviews; null without any.",
    # Customers, sellers and locations
    "customer_id": "Identifies a customer record; most serve a single order.",
    "customer_unique_id": "Identifies the buyer behind one or more customer records.",
    "customer_city": "City of the delivery address.",
    "customer_state": "State of the delivery address.",
    "seller_id": "Identifies a seller.",
    "seller_city": "City that the seller ships from.",
    "seller_state": "State that the seller ships from.",
    "zip_code_prefix": "First digits of a zip code, as text with leading zeros.",
    "latitude": "Degrees north of the equator.",
    "longitude": "Degrees east of Greenwich.",
    "city": "City of the zip prefix.",
    "state": "State of the zip prefix.",
    "point_count": "Number of different observations with both coordinates.",
    # Products
    "product_id": "Identifies a product.",
    "category_name": "Product category in the marketplace's own language.",
    "category_name_english": "Product category for English reports.",
    "name_length": "Characters in the listing's name.",
    "description_length": "Characters in the listing's description.",
    "photos_quantity": "Photos in the listing.",
    "weight_g": "Weight in grams.",
    "length_cm": "Length in centimetres.",
    "height_cm": "Height in centimetres.",
    "width_cm": "Width in centimetres.",
    # Calendar
    "date_day": "A calendar day.",
    "year": "Calendar year.",
    "month": "Month of the year, 1 to 12.",
    "day_of_month": "Day of the month, 1 to 31.",
    "day_of_week": "0 for Sunday up to 6 for Saturday.",
    "quarter": "Quarter of the year, 1 to 4.",
    "day_name": "English name of the weekday, padded to nine characters.",
    "month_name": "English name of the month, padded to nine characters.",
    "is_weekend": "True on Saturday and Sunday.",
}
